printf('%s went %s at %s UTC: %s against a normal range of %s to %s',
       metric, direction, strftime(run_start, '%Y-%m-%d %H:%M'), shown[1], shown[2], shown[3])

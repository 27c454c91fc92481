coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown')

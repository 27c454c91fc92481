SELECT range AS bucket FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR)

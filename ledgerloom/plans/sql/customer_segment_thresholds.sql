SELECT n, CAST(p60 AS DOUBLE) / 100 AS p60, CAST(p90 AS DOUBLE) / 100 AS p90 FROM thr

-- include responses
, bst AS (SELECT avg(cared_about) m1, stddev_samp(cared_about) s1, avg(excited) m2, stddev_samp(excited) s2,
                 avg(helpful_info) m3, stddev_samp(helpful_info) s3, avg(trust_leadership) m4,
                 stddev_samp(trust_leadership) s4, avg(morale) m5, stddev_samp(morale) s5 FROM r WHERE wave = 1),
fz AS (SELECT r.*, CASE WHEN s1 = 0 THEN cared_about ELSE (cared_about - m1) / s1 END AS z1,
              CASE WHEN s2 = 0 THEN excited ELSE (excited - m2) / s2 END AS z2,
              CASE WHEN s3 = 0 THEN helpful_info ELSE (helpful_info - m3) / s3 END AS z3,
              CASE WHEN s4 = 0 THEN trust_leadership ELSE (trust_leadership - m4) / s4 END AS z4,
              CASE WHEN s5 = 0 THEN morale ELSE (morale - m5) / s5 END AS z5 FROM r, bst WHERE wave = 2)

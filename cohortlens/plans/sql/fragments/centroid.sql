-- include assigned
, cent AS (SELECT segment, avg(cared_about) c1, avg(excited) c2, avg(helpful_info) c3, avg(trust_leadership) c4, avg(morale) c5
           FROM asg GROUP BY segment),
cd AS (SELECT asg.*, sqrt((cared_about - c1) ^ 2 + (excited - c2) ^ 2 + (helpful_info - c3) ^ 2 + (trust_leadership - c4) ^ 2
                          + (morale - c5) ^ 2) AS distance FROM asg JOIN cent USING (segment)),
rd AS (SELECT *, round(distance, 9) AS rdist FROM cd),
cutv AS (SELECT quantile_cont(rdist, 0.9) AS cut FROM rd),
outl AS (SELECT rd.*, cut, rdist > cut AS outlier FROM rd, cutv)

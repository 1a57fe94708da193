WITH
-- include assigned
, rg AS (SELECT max(z_cared_about) - min(z_cared_about) r1, max(z_excited) - min(z_excited) r2,
                max(z_helpful_info) - min(z_helpful_info) r3, max(z_trust_leadership) - min(z_trust_leadership) r4,
                max(z_morale) - min(z_morale) r5 FROM asg),
vec AS (SELECT segment, z_cared_about z1, z_excited z2, z_helpful_info z3, z_trust_leadership z4, z_morale z5,
               lower(trim(business_unit)) c1, lower(trim(job_level)) c2, lower(trim(flsa)) c3, lower(trim(tenure)) c4,
               count(*) AS w FROM asg GROUP BY ALL),
sizes AS (SELECT segment, count(*) AS n FROM asg GROUP BY segment),
sums AS (SELECT x.segment AS own, x.z1, x.z2, x.z3, x.z4, x.z5, x.c1, x.c2, x.c3, x.c4, y.segment AS other,
                sum(y.w * ((CASE WHEN r1 > 0 THEN abs(x.z1 - y.z1) / r1 ELSE 0 END) + (CASE WHEN r2 > 0 THEN abs(x.z2 - y.z2) / r2 ELSE 0 END)
                           + (CASE WHEN r3 > 0 THEN abs(x.z3 - y.z3) / r3 ELSE 0 END) + (CASE WHEN r4 > 0 THEN abs(x.z4 - y.z4) / r4 ELSE 0 END)
                           + (CASE WHEN r5 > 0 THEN abs(x.z5 - y.z5) / r5 ELSE 0 END)
                           + (x.c1 <> y.c1)::INT + (x.c2 <> y.c2)::INT + (x.c3 <> y.c3)::INT + (x.c4 <> y.c4)::INT) / 9.0) AS t
         FROM vec x, vec y, rg GROUP BY ALL),
ab AS (SELECT own, z1, z2, z3, z4, z5, c1, c2, c3, c4,
              max(CASE WHEN other = own THEN CASE WHEN s.n > 1 THEN t / (s.n - 1) ELSE 0.0 END END) AS a,
              min(CASE WHEN other <> own THEN t / s2.n END) AS b, max(CASE WHEN other = own THEN s.n END) AS own_n
       FROM sums JOIN sizes s ON s.segment = sums.own JOIN sizes s2 ON s2.segment = sums.other GROUP BY ALL)
SELECT asg.response_id, asg.segment,
       CASE WHEN own_n <= 1 OR ab.b IS NULL THEN 0.0 WHEN greatest(ab.a, ab.b) = 0 THEN 0.0
            ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
FROM asg JOIN ab ON ab.own = asg.segment AND ab.z1 = asg.z_cared_about AND ab.z2 = asg.z_excited AND ab.z3 = asg.z_helpful_info
                AND ab.z4 = asg.z_trust_leadership AND ab.z5 = asg.z_morale AND ab.c1 = lower(trim(asg.business_unit))
                AND ab.c2 = lower(trim(asg.job_level)) AND ab.c3 = lower(trim(asg.flsa)) AND ab.c4 = lower(trim(asg.tenure))

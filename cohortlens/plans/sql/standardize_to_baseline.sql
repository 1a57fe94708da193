WITH
-- include followup_z
SELECT response_id, z1 AS z_cared_about, z2 AS z_excited, z3 AS z_helpful_info, z4 AS z_trust_leadership,
       z5 AS z_morale FROM fz

WITH
-- include centroid
SELECT response_id, segment, distance FROM cd

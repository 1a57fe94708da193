WITH
-- include centroid
SELECT response_id, segment, rdist AS distance, cut, outlier FROM outl

WITH
-- include aligned
SELECT response_id, segment, distance, weak_fit FROM al

WITH
-- include assigned
SELECT response_id, segment, cost FROM asg

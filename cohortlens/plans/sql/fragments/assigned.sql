-- include responses
,
-- include model
,
-- include assigned_core

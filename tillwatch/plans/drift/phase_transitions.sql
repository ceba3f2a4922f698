WITH
-- include: phase_changes
SELECT * FROM phase_changes

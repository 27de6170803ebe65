WITH delivery AS {{merge_stage}}, archive AS {{archive_rows}}
SELECT *, 'kept' AS origin FROM archive ANTI JOIN delivery USING (cell_id, obs_date)
UNION ALL SELECT *, 'inserted' FROM delivery ANTI JOIN archive USING (cell_id, obs_date)
UNION ALL SELECT *, 'replaced' FROM delivery SEMI JOIN archive USING (cell_id, obs_date)

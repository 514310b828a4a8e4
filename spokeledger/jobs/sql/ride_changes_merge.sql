-- Unchanged rides, and the last change of the others unless it is a delete.
SELECT * EXCLUDE (recorded_at), false AS changed FROM rides ANTI JOIN ride_changes USING (ride_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at), true FROM ride_changes
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY change_id DESC) = 1 AND op <> 'delete'

-- uses: demand_versions
SELECT * EXCLUDE (rings, edit_id, edited_at, edit_type), edit_id AS last_edit_id
FROM demand_versions
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
        = 1
    AND edit_type IS DISTINCT FROM 'delete'

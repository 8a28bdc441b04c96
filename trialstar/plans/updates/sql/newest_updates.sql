SELECT DISTINCT ON (nct_id) *
FROM trial_updates
WHERE nct_id IS NOT NULL
ORDER BY nct_id, extracted_at DESC, update_id DESC

WITH winners AS (
    SELECT * FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT listing_id, update_id AS last_update_id, * EXCLUDE (listing_id, update_id, changed_at, withdrawn)
FROM winners
WHERE NOT withdrawn
UNION ALL BY NAME
SELECT * EXCLUDE (listed_at) FROM listings ANTI JOIN winners USING (listing_id)

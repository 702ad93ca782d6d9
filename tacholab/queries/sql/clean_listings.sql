-- uses: judged_listings
SELECT * EXCLUDE (outcome, unreadable_cells) FROM judged_listings WHERE outcome = 'kept'

-- uses: judged_listings
SELECT listings.*, outcome FROM listings JOIN judged_listings USING (listing_id) WHERE outcome <> 'kept'

-- The featured listings that fall into an age bucket.
-- uses: build_features
SELECT *, (1 + len(list_filter([1, 3, 5, 8, 12], lambda edge: vehicle_age > edge)))::INT AS bucket_no,
    ['0-1 yr', '2-3 yr', '4-5 yr', '6-8 yr', '9-12 yr', '13+ yr'][bucket_no] AS age_bucket
FROM build_features
WHERE vehicle_age <= 100

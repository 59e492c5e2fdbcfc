-- uses: profile_shape, profile_duplicates, profile_nulls, profile_document_types, profile_directions, profile_null_breakdown, profile_monthly_counts, profile_dates, profile_outliers, profile_zero_totals
SELECT 'rows' AS metric, '' AS item, row_count AS n, NULL::DOUBLE AS value FROM profile_shape
UNION ALL SELECT 'columns', '', column_count, NULL FROM profile_shape
UNION ALL SELECT 'duplicates', *, NULL FROM profile_duplicates
UNION ALL SELECT 'nulls', * FROM profile_nulls
UNION ALL SELECT 'type', * FROM profile_document_types
UNION ALL SELECT 'direction', *, NULL FROM profile_directions
UNION ALL SELECT 'no_prefix', *, NULL FROM profile_null_breakdown
UNION ALL SELECT 'month', *, NULL FROM profile_monthly_counts
UNION ALL SELECT edge, day::VARCHAR, NULL, NULL
          FROM profile_dates UNPIVOT (day FOR edge IN (first_date, last_date))
UNION ALL SELECT 'bad_dates', '', bad_dates, NULL FROM profile_dates
UNION ALL SELECT 'outliers', '', outliers, fence FROM profile_outliers
UNION ALL SELECT 'zero_totals', '', zero_totals, NULL FROM profile_zero_totals

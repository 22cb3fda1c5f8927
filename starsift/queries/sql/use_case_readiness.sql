SELECT category_name, total_review_count,
       COLUMNS('(.*)_coverage_ratio') AS '\1_readiness_ratio',
       (MAP {'Strong': 'High', 'Usable': 'Moderate', 'Limited': 'Low'})[COLUMNS('(.*)_coverage_level')]
           AS '\1_readiness_level'
FROM category_coverage

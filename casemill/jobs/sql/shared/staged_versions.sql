-- with: kept_versions
SELECT * EXCLUDE (scope) FROM kept_versions WHERE scope = 'staged'

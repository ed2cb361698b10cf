-- with: raw_reactions
-- The patterns and replacements that normalize a reaction name, in the order they apply.
SELECT
    reactionmeddrapt,
    trim(reactionmeddrapt, ' ').lower()
        .regexp_replace('[^a-z0-9\s\-]', '', 'g')
        .regexp_replace('\b\d+\b', '', 'g')
        .regexp_replace('\s+', ' ', 'g')
        .trim(' ') AS reaction_name
FROM (SELECT DISTINCT reactionmeddrapt FROM raw_reactions)

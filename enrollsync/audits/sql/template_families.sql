-- Group the template codes that shared labels tie together, so that mistyped and copied ones can be merged.
WITH RECURSIVE pairs AS (
    SELECT value AS code, label FROM template_catalog WHERE object_type = 'courses'
    UNION SELECT template_code, label FROM split_course_codes WHERE is_template AND label IS NOT NULL
), reach AS (
    SELECT DISTINCT code, code AS origin FROM pairs
    UNION SELECT b.code, origin FROM reach JOIN pairs a USING (code) JOIN pairs b USING (label) WHERE b.code > origin
), members AS (
    SELECT code, min(origin) AS family FROM reach GROUP BY code
), sizes AS (
    SELECT family, count(DISTINCT code) AS family_codes, count(DISTINCT label) AS family_labels
    FROM members JOIN pairs USING (code)
    GROUP BY family
)
SELECT code AS template_code, family, family_codes, family_labels,
    code IN (SELECT value FROM template_catalog WHERE object_type = 'courses') AS listed
FROM members JOIN sizes USING (family)

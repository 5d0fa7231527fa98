-- Split each course code into template code and suffix, recognize templates and clean their labels.
SELECT src_ord,
    CASE WHEN len(pieces) = 1 THEN '' ELSE array_to_string(pieces[:-2], '-') END AS template_code,
    pieces[-1] AS suffix,
    pieces[-1] = 'T' AS is_template,
    regexp_replace(name, ' \(template\)', '', 'gi') AS label
FROM (SELECT *, string_split(ltrim(code, '0123456789'), '-') AS pieces FROM course_list)

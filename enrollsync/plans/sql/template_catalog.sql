-- Turn the CRM's option lists into ordered catalogs from template code to label.
SELECT object_type, o.value AS value, arg_max(o.label, place) AS label, CAST(min(place) - 1 AS INTEGER) AS opt_ord
FROM (SELECT object_type, unnest(options) AS o, generate_subscripts(options, 1) AS place FROM template_property)
WHERE o.value IS NOT NULL AND o.label IS NOT NULL
GROUP BY ALL

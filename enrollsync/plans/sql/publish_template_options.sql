-- Send each new template to the CRM's option lists for courses and instances, and save the grown catalog.
SELECT unnest(['courses', 'instances']) AS object_type, value, label,
    CAST(json_object('label', label, 'value', value) AS VARCHAR) AS payload
FROM discover_templates

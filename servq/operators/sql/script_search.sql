SELECT script_id, path FROM job_script WHERE (body IS NOT NULL AND body != '' AND list_bool_or(list_transform(list_transform(string_split(regexp_replace(body, '\r?\n$', ''), chr(10)), lambda l: regexp_replace(l, '\r$', '')), lambda l: regexp_matches(l, '(?i)(from|join)[ \t]+ods_after_sale_refund'))))

SELECT doc_id FROM documents WHERE (text IS NOT NULL AND text != '' AND list_bool_or(list_transform(list_transform(string_split(regexp_replace(text, '\r?\n$', ''), chr(10)), lambda l: regexp_replace(l, '\r$', '')), lambda l: regexp_matches(l, '(?i)licen[sc]e'))))

SELECT word, count(*) AS word_count, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word

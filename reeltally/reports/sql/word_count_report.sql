SELECT *, concat(word, chr(9), word_count) AS report_line FROM file_words

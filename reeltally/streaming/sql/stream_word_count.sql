SELECT word, word_count FROM file_words

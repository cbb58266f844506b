-- uses: articles, texts, text_mentions
SELECT id, start_pos, n_tokens, term, label FROM articles JOIN texts USING (summary) JOIN text_mentions USING (text_no)

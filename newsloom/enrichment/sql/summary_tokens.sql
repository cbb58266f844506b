-- uses: articles, texts, text_tokens
SELECT id, pos, token FROM articles JOIN texts USING (summary) JOIN text_tokens USING (text_no)

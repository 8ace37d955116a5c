"""Operations for preparing text corpora: archives, filters, near-duplicate
search, language identification, scoring, tokenisation and chat formatting."""

SELECT * FROM paper_lists WHERE list_name IN ('eval_cite', 'eval_recommend', 'eval_classify') AND entry IS NOT NULL

SELECT * FROM general_scope WHERE is_text_analysis_ready

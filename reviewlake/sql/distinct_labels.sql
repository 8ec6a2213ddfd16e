SELECT DISTINCT topic_table, label FROM topic_scores

-- The topic assignments with a flag for each cohort.
SELECT *, sentiment_cohort = 'Dissatisfaction' AS d, sentiment_cohort = 'Satisfaction' AS s FROM topic_assignments

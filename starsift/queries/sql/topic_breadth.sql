SELECT topic_id, count(*) FILTER (part > 0) AS covered_segment_count,
       count(*) FILTER (part >= 0.05) AS segment_count_above_05_share,
       count(*) FILTER (part >= 0.10) AS segment_count_above_10_share,
       max(part) AS max_segment_share, sum(part * part) AS concentration_hhi,
       if(round(concentration_hhi, 12) >= 0.25, 'Concentrated',
          if(segment_count_above_05_share >= 6, 'Broad', 'Moderate')) AS breadth_type,
       avg(is_segment_reporting_eligible::INT) AS eligible_segment_ratio
FROM (SELECT *, sum(document_count_dissatisfaction) OVER (PARTITION BY topic_id) AS total,
             document_count_dissatisfaction / total AS part
      FROM topic_segments)
WHERE total > 0
GROUP BY topic_id

SELECT pulocationid, count(*) AS rides FROM ${rides_of_both_topics} GROUP BY ALL

-- needs: scored_calls
SELECT load_date, CASE WHEN row_number() OVER (ORDER BY load_date) <= 3 THEN 1 ELSE 2 END AS run_no,
    count(*) AS n_calls, sum(num_chunks)::BIGINT AS n_chunks, avg(average_score) AS mean_score
FROM (SELECT *, loaded_at::DATE AS load_date FROM scored_calls)
GROUP BY load_date

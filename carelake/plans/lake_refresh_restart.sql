-- uses: output_rows
SELECT output_name, partition_1, partition_2, count(*) AS row_count FROM output_rows GROUP BY ALL

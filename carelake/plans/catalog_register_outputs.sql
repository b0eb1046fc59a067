-- uses: output_totals
SELECT output_name AS table_name, column_count, partition_columns, row_count FROM output_totals

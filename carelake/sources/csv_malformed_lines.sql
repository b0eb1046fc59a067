-- uses: split_lines
SELECT feed, file_path, line_text, reason FROM split_lines WHERE reason IS NOT NULL

-- Lines containing the literal text 'the'.
SELECT file_name, line_no, line FROM text_lines WHERE contains(line, 'the')

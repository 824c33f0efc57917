-- with: line_tokens
SELECT file_id, line_no, frame, ((pos + 2) // 3)::INT AS token_no, codon FROM line_tokens WHERE NOT in_header

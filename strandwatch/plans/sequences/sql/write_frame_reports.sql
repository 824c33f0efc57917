-- with: format_frame_counts
SELECT frame, amino_acid, n, '_RF' || frame AS folder_suffix, report_line FROM format_frame_counts

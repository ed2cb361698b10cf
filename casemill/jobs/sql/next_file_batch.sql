-- with: pending_files
SELECT file_name, file_date, page, place::INT AS batch_pos FROM pending_files WHERE place <= 50

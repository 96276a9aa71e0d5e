SELECT source_path, line_order FROM parsed WHERE is_done

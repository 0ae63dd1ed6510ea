SELECT feature, value, row_count, value_index, value_index = value_count - 1 AS dropped FROM vocabulary

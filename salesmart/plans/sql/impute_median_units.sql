SELECT median_units, fill_units, rows_filled FROM units_median

[regexp_replace(printf('%.4f', round(x, 4) + 0), '[.]0000', '') FOR x IN figures]

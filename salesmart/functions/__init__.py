"""Column-expression helpers: date parsing, text tidying, exact rounding and display labels."""

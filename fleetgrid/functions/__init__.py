"""Column expressions: grid quantisation, time parsing, ranges, weather codes and HTML text."""

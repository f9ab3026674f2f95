"""DataFrame -> DataFrame operators.

Every operator works on a keyed daily series: ``keys`` name the series (by
default just ``ticker``; ``("basket", "ticker")`` or ``("source_file",
"ticker")`` run many histories side by side) and ``bar_date`` orders it.
No operator collects data to the driver or loops over tickers.
"""

SELECT published_bars.*, commodity, product FROM published_bars JOIN instruments USING (symbol)

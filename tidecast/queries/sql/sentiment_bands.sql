SELECT * FROM (VALUES
    ('-inf'::DOUBLE, 25::DOUBLE, 'Extreme Fear'),
    (25, 45, 'Fear'),
    (45, 55, 'Neutral'),
    (55, 75, 'Greed'),
    (75, 'inf'::DOUBLE, 'Extreme Greed')
) AS bands(band_start, band_end, fear_greed_cls)

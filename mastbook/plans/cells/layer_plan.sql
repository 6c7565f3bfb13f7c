-- The frequency layers in numbering order.
SELECT * FROM (VALUES
    (1, 'L2100'), (2, 'L1900'), (3, 'L700'), (4, 'L2100-3'), (5, 'NA1'), (6, 'NA2'),
    (7, 'L600'), (8, 'NA3'), (9, 'NA4'), (10, 'NA5'), (11, 'L2100-2')
) AS layers(layer_no, Layer)

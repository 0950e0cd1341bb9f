-- Body cells of the price and macro sheets named by the row-2 header of their column.
WITH sheets AS (
  SELECT * FROM sheet_cells
  WHERE sheet = 1 AND (path LIKE '%precios.xlsx' OR path LIKE '%macro_a.xlsx' OR path LIKE '%macro_b.xlsx')
), last AS (
  SELECT path, sheet, max("row") AS last_row FROM sheets GROUP BY path, sheet
), header AS (
  SELECT path, sheet, col, text AS header FROM sheets WHERE "row" = 2
)
SELECT b.path, b.sheet, b."row", b.col, h.header, b.text
FROM sheets b JOIN last l USING (path, sheet) JOIN header h USING (path, sheet, col)
WHERE b."row" >= CASE WHEN b.path LIKE '%precios.xlsx' THEN 4 ELSE 3 END AND b."row" < l.last_row

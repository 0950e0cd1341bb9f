-- Every cell of the activity (sheet 3) and macro (sheet 1) rows whose column-1 text has a period label's length.
WITH kept AS (
  SELECT path, sheet, "row" FROM sheet_cells
  WHERE col = 1
    AND ((path LIKE '%actividad.xlsx' AND sheet = 3 AND length(text) BETWEEN 6 AND 8)
      OR ((path LIKE '%macro_a.xlsx' OR path LIKE '%macro_b.xlsx') AND sheet = 1 AND length(text) = 4))
)
SELECT c.path, c.sheet, c."row", c.col, c.text
FROM sheet_cells c SEMI JOIN kept k ON c.path = k.path AND c.sheet = k.sheet AND c."row" = k."row"

-- The legs of the standard page flow.
SELECT page::INT AS step, page AS from_page, page + 1 AS to_page FROM range(1, 7) AS pages(page)

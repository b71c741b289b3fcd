-- uses: stamp_task, top_categories
SELECT * FROM stamp_task WHERE categoryid IN (SELECT category_id FROM top_categories)

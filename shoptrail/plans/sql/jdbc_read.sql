-- uses: stamp_task
SELECT * FROM stamp_task

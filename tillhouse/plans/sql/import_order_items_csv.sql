SELECT * FROM csv_items

WITH @base_list, @backlog, @cells, @layouts, @bad_values
SELECT * FROM bad_values

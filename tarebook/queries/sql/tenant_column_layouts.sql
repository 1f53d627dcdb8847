WITH @base_list, @layouts
SELECT * FROM layouts

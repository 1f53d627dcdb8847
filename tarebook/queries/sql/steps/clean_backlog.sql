@base_list,
@backlog,
@clean_rows
